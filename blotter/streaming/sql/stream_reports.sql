SELECT * FROM ${plans.report_batch}
