"""Writers: text reports, XML, console, JDBC tables and published snapshots."""
