SELECT *, count(*) OVER () AS n_selected, count(*) OVER () / (SELECT count(*) FROM listings) AS selected_share
FROM $distances_to_study_location WHERE distance_km <= 1
