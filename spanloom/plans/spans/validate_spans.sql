SELECT span_id, comment_unique_key,
       CASE WHEN cleaned_comment IS NULL THEN 'no_text'
            WHEN theme_start_char NOT BETWEEN 0 AND theme_end_char
              OR theme_end_char > length(cleaned_comment) THEN 'bad_offsets'
            WHEN cleaned_comment[theme_start_char + 1:theme_end_char] <> theme_text
              THEN 'text_differs'
            ELSE 'valid' END AS verdict,
       if(verdict = 'text_differs', cleaned_comment[theme_start_char + 1:theme_end_char], NULL)
           AS found_text
FROM {{with_comment(span_candidates)}}
