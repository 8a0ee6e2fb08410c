"""Column expressions: calendar, seasons, cyclical terms, degree-hours, power curve,
time parsing and grid positions. Every function returns a JVM-side Column."""
