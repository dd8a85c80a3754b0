"""Column expressions shared by the models and reports. All of them run inside the JVM."""
