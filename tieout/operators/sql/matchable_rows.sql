-- uses: normalized_rows
SELECT * FROM normalized_rows WHERE keyed AND total IS NOT NULL
