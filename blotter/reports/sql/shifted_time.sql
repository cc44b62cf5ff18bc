-- An expression: the time under which the reports present the row.
${reports.strict_time} + INTERVAL 1095 DAY
