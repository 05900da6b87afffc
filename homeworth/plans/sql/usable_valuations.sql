-- The logged predictions that can be judged, with their error and absolute percentage error.
SELECT *, actual - predicted AS e, 100 * abs(e) / actual AS ape FROM valuations
WHERE actual > 0 AND predicted IS NOT NULL
