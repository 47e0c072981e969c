SELECT * FROM $frequency_maps
