-- uses: bronze_attributes
-- Writing a month again changes nothing.
SELECT * FROM bronze_attributes
