"""Query plans over a folder of submission tables, and the batch jobs composed from them."""
