"""Jobs for the provisional feed, which reports deaths long before the yearly files arrive."""
