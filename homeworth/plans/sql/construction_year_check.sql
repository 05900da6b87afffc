SELECT source, count(age) AS n_known, count(*) FILTER (age < 0) AS n_future, min(age) AS min_age, max(age) AS max_age
FROM (
    SELECT unnest(['advertiser', 'cadastre']) AS source, 2018 - unnest([constructionyear, cadconstructionyear]) AS age
    FROM listings
) GROUP BY source
