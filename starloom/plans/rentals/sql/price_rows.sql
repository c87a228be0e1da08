-- The price dimension without its id, which may go to any row.
SELECT price, weekly_price, monthly_price, security_deposit, cleaning_fee, extra_people FROM ${stage_listings}
