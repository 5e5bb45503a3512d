"""Sources and sinks: Parquet tables, message-layout topics, keyed stores."""
