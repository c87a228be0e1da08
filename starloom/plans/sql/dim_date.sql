SELECT days.id, days.day, days.month, days.year, count(staged.line_no) AS matched_rows
FROM ${registry_days} days
LEFT JOIN ${stage_registrations} staged ON staged.d_reg = make_date(days.year, days.month, days.day)
GROUP BY ALL
