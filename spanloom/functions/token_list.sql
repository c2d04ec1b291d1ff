regexp_extract_all($input, '[\pL\pN_]+|[^\pZ\t-\r\x1c-\x1f\x85]')
