{{labels}}
