SELECT * FROM profiles_by_year
