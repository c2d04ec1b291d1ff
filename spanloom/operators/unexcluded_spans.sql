SELECT * FROM $input WHERE {{lowered(theme_text)}} NOT IN {{exclusion_entries}}
