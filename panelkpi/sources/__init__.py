"""Sources and sinks: submission tables, CSV folders, the published store and exports."""
