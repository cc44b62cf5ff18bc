-- An expression: the row's arrest_text as a flag, null if it is unknown.
CASE lower(arrest_text) WHEN 'true' THEN true WHEN 'false' THEN false END
