"""Column expressions using Spark SQL built-ins that behave the same with ANSI mode on or off."""
