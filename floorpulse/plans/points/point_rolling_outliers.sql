-- uses: outliers
SELECT * FROM outliers
