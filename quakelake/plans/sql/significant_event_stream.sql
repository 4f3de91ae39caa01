SELECT * FROM gold_significant
