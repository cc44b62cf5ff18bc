-- An expression: the row's date_text as a time, null unless it has exactly the export's form.
CASE WHEN regexp_full_match(date_text, '\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]')
      AND substr(date_text, 7, 4) <> '0000'
     THEN try_strptime(upper(date_text), '%m/%d/%Y %I:%M:%S %p') END
