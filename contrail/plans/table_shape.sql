-- Row and column count of the judgments table.
SELECT count(*) AS n_rows, CAST(15 AS INTEGER) AS n_columns FROM judgments
