SELECT 'flight' AS table_name, 'not_null' AS rule, c AS column_name, CAST(n AS BIGINT) AS violations FROM (
  SELECT unnest([
    {'c': 'year', 'n': count_if(year IS NULL)}, {'c': 'month', 'n': count_if(month IS NULL)},
    {'c': 'day', 'n': count_if(day IS NULL)}, {'c': 'day_of_week', 'n': count_if(day_of_week IS NULL)},
    {'c': 'airline_code', 'n': count_if(airline_code IS NULL)}, {'c': 'origin_airport', 'n': count_if(origin_airport IS NULL)},
    {'c': 'destination_airport', 'n': count_if(destination_airport IS NULL)},
    {'c': 'diverted', 'n': count_if(diverted IS NULL)}, {'c': 'cancelled', 'n': count_if(cancelled IS NULL)}], max_depth := 2)
  FROM conformed)
UNION ALL SELECT 'flight', 'max_length', c, n FROM (
  SELECT unnest([
    {'c': 'airline_code', 'n': count_if(length(airline_code) > 5)}, {'c': 'origin_airport', 'n': count_if(length(origin_airport) > 5)},
    {'c': 'destination_airport', 'n': count_if(length(destination_airport) > 5)},
    {'c': 'tail_number', 'n': count_if(length(tail_number) > 10)},
    {'c': 'cancellation_reason', 'n': count_if(length(cancellation_reason) > 1)}], max_depth := 2)
  FROM conformed)
UNION ALL SELECT 'airline', 'not_null', 'iata_code', count_if(iata_code IS NULL) FROM carriers
UNION ALL SELECT 'airline', 'not_null', 'airline_name', count_if(airline_name IS NULL) FROM carriers
UNION ALL SELECT 'airline', 'max_length', 'iata_code', count_if(length(iata_code) > 5) FROM carriers
UNION ALL SELECT 'airline', 'max_length', 'airline_name', count_if(length(airline_name) > 100) FROM carriers
UNION ALL SELECT 'airport', 'not_null', 'iata_code', count_if(iata_code IS NULL) FROM airfields
UNION ALL SELECT 'airport', 'not_null', 'airport_name', count_if(airport_name IS NULL) FROM airfields
UNION ALL SELECT 'airport', 'max_length', 'iata_code', count_if(length(iata_code) > 5) FROM airfields
UNION ALL SELECT 'airport', 'max_length', 'airport_name', count_if(length(airport_name) > 150) FROM airfields
UNION ALL SELECT 'airport', 'max_length', 'city', count_if(length(city) > 100) FROM airfields
UNION ALL SELECT 'airport', 'max_length', 'state', count_if(length(state) > 50) FROM airfields
UNION ALL SELECT 'airport', 'max_length', 'country', count_if(length(country) > 50) FROM airfields
UNION ALL SELECT 'dim_date', 'not_null', c, n FROM (
  SELECT unnest([
    {'c': 'date_id', 'n': count_if(date_id IS NULL)}, {'c': 'year', 'n': count_if(year IS NULL)},
    {'c': 'quarter', 'n': count_if(quarter IS NULL)}, {'c': 'month', 'n': count_if(month IS NULL)},
    {'c': 'month_name', 'n': count_if(month_name IS NULL)}, {'c': 'week', 'n': count_if(week IS NULL)},
    {'c': 'day', 'n': count_if(day IS NULL)}, {'c': 'day_of_week', 'n': count_if(day_of_week IS NULL)},
    {'c': 'day_name', 'n': count_if(day_name IS NULL)}, {'c': 'is_weekend', 'n': count_if(is_weekend IS NULL)}], max_depth := 2)
  FROM dim_date)
UNION ALL SELECT 'dim_date', 'range', 'quarter', count_if(quarter NOT BETWEEN 1 AND 4) FROM dim_date
UNION ALL SELECT 'dim_date', 'range', 'month', count_if(month NOT BETWEEN 1 AND 12) FROM dim_date
UNION ALL SELECT 'dim_date', 'range', 'day', count_if(day NOT BETWEEN 1 AND 31) FROM dim_date
UNION ALL SELECT 'dim_date', 'range', 'day_of_week', count_if(day_of_week NOT BETWEEN 1 AND 7) FROM dim_date
UNION ALL SELECT 'dim_date', 'max_length', 'month_name', count_if(length(month_name) > 10) FROM dim_date
UNION ALL SELECT 'dim_date', 'max_length', 'day_name', count_if(length(day_name) > 10) FROM dim_date
UNION ALL SELECT 'dim_airlines', 'not_null', 'airline_id', count_if(airline_id IS NULL) FROM dim_airlines
UNION ALL SELECT 'dim_airlines', 'not_null', 'iata_code', count_if(iata_code IS NULL) FROM dim_airlines
UNION ALL SELECT 'dim_airlines', 'not_null', 'airline_name', count_if(airline_name IS NULL) FROM dim_airlines
UNION ALL SELECT 'dim_airlines', 'max_length', 'iata_code', count_if(length(iata_code) > 5) FROM dim_airlines
UNION ALL SELECT 'dim_airlines', 'max_length', 'airline_name', count_if(length(airline_name) > 100) FROM dim_airlines
UNION ALL SELECT 'dim_airports', 'not_null', 'airport_id', count_if(airport_id IS NULL) FROM dim_airports
UNION ALL SELECT 'dim_airports', 'not_null', 'iata_code', count_if(iata_code IS NULL) FROM dim_airports
UNION ALL SELECT 'dim_airports', 'not_null', 'airport_name', count_if(airport_name IS NULL) FROM dim_airports
UNION ALL SELECT 'dim_airports', 'max_length', 'iata_code', count_if(length(iata_code) > 5) FROM dim_airports
UNION ALL SELECT 'dim_airports', 'max_length', 'airport_name', count_if(length(airport_name) > 150) FROM dim_airports
UNION ALL SELECT 'dim_airports', 'max_length', 'city', count_if(length(city) > 100) FROM dim_airports
UNION ALL SELECT 'dim_airports', 'max_length', 'state', count_if(length(state) > 50) FROM dim_airports
UNION ALL SELECT 'dim_airports', 'max_length', 'country', count_if(length(country) > 50) FROM dim_airports
UNION ALL SELECT 'fact_flights', 'not_null', c, n FROM (
  SELECT unnest([
    {'c': 'flight_id', 'n': count_if(flight_id IS NULL)}, {'c': 'date_id', 'n': count_if(date_id IS NULL)},
    {'c': 'airport_dep_id', 'n': count_if(airport_dep_id IS NULL)}, {'c': 'airport_arr_id', 'n': count_if(airport_arr_id IS NULL)},
    {'c': 'airline_id', 'n': count_if(airline_id IS NULL)}, {'c': 'cancelled', 'n': count_if(cancelled IS NULL)},
    {'c': 'nb_vols', 'n': count_if(nb_vols IS NULL)}], max_depth := 2)
  FROM fact)
UNION ALL SELECT 'fact_flights', 'range', 'cancelled', count_if(cancelled NOT IN (0, 1)) FROM fact
