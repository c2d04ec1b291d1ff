-- Full Unicode lower case, which differs from DuckDB's for the dotted I and the final sigma.
lower(replace(regexp_replace($input, '(\pL\pM*)Σ($|\PL)', '\1ς\2', 'g'), 'İ', 'i' || chr(775)))
