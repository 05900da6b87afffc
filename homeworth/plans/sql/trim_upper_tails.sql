SELECT * FROM listings
QUALIFY (
    bathnumber > quantile_cont(bathnumber, 0.995::DOUBLE) OVER ()
    OR roomnumber > quantile_cont(roomnumber, 0.995::DOUBLE) OVER ()
    OR constructedarea > quantile_cont(constructedarea, 0.995::DOUBLE) OVER ()
    OR distance_to_avenue > quantile_cont(distance_to_avenue, 0.995::DOUBLE) OVER ()
) IS NOT TRUE
