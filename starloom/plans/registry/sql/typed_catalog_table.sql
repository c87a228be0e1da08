SELECT * FROM ${stage_registrations}
