SELECT row_id, assetid, price, sqrt((latitude - 40.409554) ** 2 + (longitude + 3.659439) ** 2) / 0.011798952599750912
       AS distance_km
FROM listings
