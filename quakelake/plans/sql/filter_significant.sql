SELECT * FROM fsig
