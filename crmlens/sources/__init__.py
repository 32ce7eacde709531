"""Sources and sinks: CRM tables, JDBC, workbooks, snapshots and upsert tables."""
