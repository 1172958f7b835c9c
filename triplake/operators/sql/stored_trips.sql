-- Silver, with its instants as UTC timestamps.
SELECT * REPLACE (
    make_timestamp(epoch_us(scheduled_departure)) AS scheduled_departure,
    make_timestamp(epoch_us(actual_departure)) AS actual_departure,
    make_timestamp(epoch_us(scheduled_arrival)) AS scheduled_arrival,
    make_timestamp(epoch_us(actual_arrival)) AS actual_arrival,
    make_timestamp(epoch_us(event_timestamp)) AS event_timestamp,
    make_timestamp(epoch_us(processed_at)) AS processed_at)
FROM silver_trips
