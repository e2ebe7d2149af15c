-- uses: report_lines
SELECT unnest(['parquet', 'csv']) AS file_format, * FROM report_lines
