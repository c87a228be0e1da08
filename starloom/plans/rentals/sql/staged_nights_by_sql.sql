SELECT listing_id, count(*) AS staged_rows FROM ${stage_calendar} GROUP BY listing_id
