SELECT DISTINCT operation_id AS id, oper_code, oper_name FROM ${keyed_registrations}
