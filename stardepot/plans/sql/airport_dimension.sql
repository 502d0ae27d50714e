SELECT * FROM dim_airports
