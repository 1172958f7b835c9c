SELECT * FROM ranked_stations WHERE rank_no <= 20
