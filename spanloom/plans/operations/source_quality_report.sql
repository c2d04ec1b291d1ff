WITH faulty AS (
    SELECT 'repeated_comment' AS check_name
    FROM cleaned_comments GROUP BY comment_unique_key HAVING count(*) > 1
    UNION ALL
    SELECT 'null_text' FROM cleaned_comments WHERE cleaned_comment IS NULL
    GROUP BY comment_unique_key
    UNION ALL
    SELECT 'blank_text' FROM cleaned_comments WHERE len({{word_list(cleaned_comment)}}) = 0
    GROUP BY comment_unique_key
    UNION ALL
    SELECT 'comment_without_fact'
    FROM cleaned_comments ANTI JOIN comment_facts USING (comment_unique_key)
    GROUP BY comment_unique_key
    UNION ALL
    SELECT 'fact_without_comment'
    FROM comment_facts ANTI JOIN cleaned_comments USING (comment_unique_key)
    GROUP BY comment_unique_key
    UNION ALL
    SELECT 'several_facts' FROM comment_facts
    GROUP BY comment_unique_key HAVING count(*) > count(DISTINCT up_id)
    UNION ALL
    SELECT 'several_organisations' FROM comment_facts
    GROUP BY comment_unique_key HAVING count(DISTINCT up_id) > 1
    UNION ALL
    SELECT 'null_posted_date' FROM comment_facts WHERE posted_date IS NULL
    UNION ALL
    SELECT 'posted_after_load' FROM comment_facts WHERE posted_date > loaded_at
    UNION ALL
    SELECT 'loaded_late' FROM comment_facts WHERE loaded_at > posted_date + INTERVAL 168 HOURS
)
SELECT checks.check_name, count(faulty.check_name) AS faults
FROM unnest([
    'repeated_comment', 'null_text', 'blank_text', 'comment_without_fact', 'fact_without_comment',
    'several_facts', 'several_organisations', 'null_posted_date', 'posted_after_load', 'loaded_late'
]) checks(check_name)
LEFT JOIN faulty ON faulty.check_name = checks.check_name
GROUP BY checks.check_name
