-- The input spans with recommend and confidence where they are relevant.
SELECT s.*, c.recommend, c.confidence
FROM $input s
LEFT JOIN {{text_categories($input)}} c ON c.theme_text = if(s.relevant = 1, s.theme_text, NULL)
