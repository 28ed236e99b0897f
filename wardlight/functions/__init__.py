"""Column expressions shared by the reports, jobs and streams. All of them run inside the JVM."""
