SELECT listing_id, date, concat_ws('-', year(night), month(night), day(night)) AS date_key FROM ${calendar_nights}
