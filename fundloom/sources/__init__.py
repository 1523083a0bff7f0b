"""Sources and sinks: table readers, registrar feed readers, table writers."""
