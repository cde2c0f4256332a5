SELECT * FROM coded_stores
