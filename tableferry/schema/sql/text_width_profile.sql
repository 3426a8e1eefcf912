WITH limits(column_name, byte_limit) AS (
    VALUES ('paper_guid', 36), ('paper_kind', 70), ('title', 290), ('body_text', 65535), ('meta_xml', 65535),
           ('scan_clock', 16), ('signed_stamp', 34)
),
texts AS (
    UNPIVOT (SELECT paper_guid, paper_kind, title, body_text, meta_xml, scan_clock, signed_stamp FROM src_papers)
    ON COLUMNS(*) INTO NAME column_name VALUE content
)
SELECT column_name, byte_limit, count(content) AS filled_rows,
       max(length(content))::INT AS max_chars, max(strlen(content))::INT AS max_bytes,
       count(*) FILTER (regexp_matches(content, '[^\x00-\x7F]')) AS non_ascii_rows,
       count(*) FILTER (strlen(content) > byte_limit) AS too_long_rows
FROM limits LEFT JOIN texts USING (column_name)
GROUP BY ALL
