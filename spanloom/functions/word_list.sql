regexp_extract_all($input, '[^\pZ\t-\r\x1c-\x1f\x85]+')
