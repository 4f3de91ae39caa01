SELECT * FROM silver
