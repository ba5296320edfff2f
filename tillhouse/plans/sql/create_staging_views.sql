-- uses: build_models
SELECT model AS table_name, row_count FROM build_models WHERE materialization = 'view'
