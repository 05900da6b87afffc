SELECT row_id, cusec, locationid, locationname, z.assetid, z.price,
       CASE WHEN z.price > 0 THEN ln(z.price) END AS logprice
FROM $listings_in_zones z JOIN $listings_in_sections s USING (row_id)
