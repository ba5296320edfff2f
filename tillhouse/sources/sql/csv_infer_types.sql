-- uses: line_fields
SELECT source_table, column_name, count(*) - count(field) AS null_values,
    count(field) FILTER (is_integer) AS integer_values,
    count(field) FILTER (is_decimal AND NOT is_integer) AS decimal_values,
    count(field) FILTER (NOT is_decimal) AS text_values,
    CASE WHEN text_values > 0 OR count(field) = 0 THEN 'string' WHEN decimal_values > 0 THEN 'double' ELSE 'bigint' END
        AS inferred_type
FROM line_fields
GROUP BY source_table, column_name
