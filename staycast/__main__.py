from staycast.cli import main

main()
