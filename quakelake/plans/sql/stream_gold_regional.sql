SELECT * FROM gold_regional
