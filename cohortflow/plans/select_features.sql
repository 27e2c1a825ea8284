SELECT * FROM (VALUES ('SignIn', 1, false), ('sub', 2, false), ('read', 3, false), ('purchase', 4, false),
  ('share', 5, false), ('unsub', 6, false), ('os_iOS', 7, true), ('os_Android', 8, true), ('gender_male', 9, true),
  ('gender_female', 10, true)) AS t(column_name, position, is_indicator)
