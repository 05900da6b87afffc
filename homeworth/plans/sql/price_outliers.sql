SELECT row_id, assetid, price, constructedarea, q1 - 10 * (q3 - q1) AS lower_fence, q3 + 10 * (q3 - q1) AS upper_fence
FROM (SELECT *, quantile_cont(price, 0.25) OVER () AS q1, quantile_cont(price, 0.75) OVER () AS q3 FROM listings)
WHERE price < lower_fence OR price > upper_fence
