SELECT *, comment_unique_key AS span_group, span_id AS place FROM $input
