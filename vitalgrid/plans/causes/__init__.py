"""Jobs that analyze the frequency and co-occurrence of certified drugs and conditions."""
