SELECT * FROM ${stage_registrations} WHERE d_reg BETWEEN DATE '2012-01-01' AND DATE '2040-12-31'
