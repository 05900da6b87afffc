WITH pieces AS (
    SELECT *, [
        regexp_extract(t, '^ *(\d+) *° *(\d+) *'' *(?:(\d+(?:\.\d+)?) *(?:''''|") *)?([NESWO]) *\z',
            ['d', 'm', 's', 'h'])
        FOR t IN [latitud, longitud]
    ] AS dms
    FROM addresses
), decoded AS (
    SELECT *, [
        if(p.h IN ('N', 'E'), 1, -1)
        * (TRY_CAST(p.d AS DOUBLE) + TRY_CAST(p.m AS DOUBLE) / 60 + coalesce(TRY_CAST(p.s AS DOUBLE), 0) / 3600)
        FOR p IN dms
    ] AS point
    FROM pieces
)
SELECT cod_ndp, via_clase, via_nombre, numero, nomdis AS district,
       coalesce(nombre, barrio::BIGINT::VARCHAR) AS neighbourhood,
       point[1] AS latitude, point[2] AS longitude
FROM decoded
LEFT JOIN districts d ON d.coddis = distrito
LEFT JOIN (SELECT coddis, codbar, arg_min(nombre, objectid) AS nombre FROM official_areas GROUP BY ALL) o
       ON o.coddis = distrito AND o.codbar = barrio
