SELECT * FROM legacy_trips WHERE starttime IS NOT NULL
