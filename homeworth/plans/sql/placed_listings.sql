-- The listings that have both a zone and a census section, with the smallest of each and the derived columns.
SELECT z.* REPLACE (if(hasparkingspace = 0, 1, parkingspaceprice) AS parkingspaceprice), cusec,
       CASE WHEN price > 0 THEN ln(price) END AS logprice, if(flatlocationid = 1, 1, 0) AS interior,
       2018 - cadconstructionyear AS age
FROM $listings_in_first_zone z JOIN (SELECT row_id, min(cusec) AS cusec FROM $listings_in_sections
    GROUP BY ALL) USING (row_id)
