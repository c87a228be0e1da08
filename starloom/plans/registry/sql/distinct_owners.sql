SELECT DISTINCT person, reg_addr_koatuu FROM ${stage_registrations}
