-- Without ASCII punctuation, in lower case.
{{lowered(regexp_replace($input, '[[:punct:]]', '', 'g'))}}
