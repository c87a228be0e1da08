SELECT * FROM ${fact_registrations}
