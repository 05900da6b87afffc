WITH adverts AS (SELECT row_id, ((row_id % 5 + 5) % 5)::INT AS fold, locationname, unitprice FROM $zoned_adverts)
SELECT *, coalesce(
    (SELECT avg(unitprice) FROM adverts WHERE fold <> own.fold AND unitprice > 0 AND locationname = own.locationname),
    (SELECT avg(unitprice) FROM adverts WHERE fold <> own.fold AND unitprice > 0)
) AS zone_mean_unitprice
FROM adverts own
