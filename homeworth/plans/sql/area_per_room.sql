SELECT isstudio, count(*) AS n_rows, avg(constructedarea) AS mean_area,
       avg(constructedarea / roomnumber) AS mean_area_per_room
FROM listings WHERE roomnumber > 0 AND constructedarea IS NOT NULL AND isstudio IN (0, 1) GROUP BY isstudio
