SELECT * FROM dim_airlines
