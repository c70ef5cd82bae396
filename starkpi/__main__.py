from starkpi.cli import main

main()
