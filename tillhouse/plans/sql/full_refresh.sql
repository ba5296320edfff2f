-- uses: dq_non_empty, build_models
SELECT unnest(['snapshot', 'raw']) AS layer, table_name, row_count, 0 AS failures, true AS published
FROM dq_non_empty
UNION ALL
SELECT if(materialization = 'view', 'staging', 'mart'), model, row_count, failures, published FROM build_models
